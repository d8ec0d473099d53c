-- Orders and stays per hospital and drug.
WITH stays AS (SELECT *, count(*) OVER (PARTITION BY hospitalid) AS hospital_stays FROM eicu_patient)
SELECT
    hospitalid, coalesce(nullif(upper(trim(drugname, ' ')), ''), 'UNKNOWN') AS drug, count(*) AS order_count,
    count(DISTINCT patientunitstayid) AS stay_count, stay_count / max(hospital_stays) AS stay_share
FROM eicu_medication JOIN stays USING (patientunitstayid)
WHERE lower(trim(drugordercancelled, ' ')) IS DISTINCT FROM 'yes'
GROUP BY hospitalid, drug
