WITH people AS $beneficiaries
FROM $lenient_flags
