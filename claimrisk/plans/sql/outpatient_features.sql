WITH claims AS $claims
FROM $outpatient_block
