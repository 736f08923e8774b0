WITH deaths AS (
    SELECT BeneID, max(try_cast(DOD AS DATE)) AS death_date
    FROM $beneficiaries
    WHERE regexp_full_match(DOD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND left(DOD, 4) BETWEEN '1678' AND '2261'
    GROUP BY BeneID
)
SELECT claim_type, ClaimID, Provider, BeneID, death_date, ClaimStartDay - death_date AS days_after, reimbursed
FROM $claims JOIN deaths USING (BeneID)
WHERE days_after > 0
