WITH claims AS $claims, people AS $beneficiaries, recoded AS $lenient_flags
FROM $patient_block
