-- The intensive-care network's stays with their first-day vital signs under the hospital's names.
WITH monitor AS (
    SELECT
        patientunitstayid,
        try_cast(trunc(try_cast(regexp_extract(observationoffset,
            '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INTEGER) AS observationoffset,
        list_filter([try_cast(regexp_extract(COLUMNS('^(temperature|sao2|heartrate|respiration|systemicsystolic)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)], lambda x: isfinite(x))[1] AS "\0"
    FROM eicu_vitalperiodic
), first_day AS (
    SELECT
        patientunitstayid,
        CASE WHEN systemicsystolic BETWEEN 40 AND 300 THEN systemicsystolic END AS sbp,
        CASE WHEN sao2 BETWEEN 50 AND 100 THEN sao2 END AS spo2,
        CASE WHEN heartrate BETWEEN 20 AND 250 THEN heartrate END AS hr,
        temperature,
        respiration AS resp_rate
    FROM monitor WHERE observationoffset BETWEEN 0 AND 1439
), stays AS (
    SELECT
        patientunitstayid, uniquepid, hospitalid, trim(age, ' ') = '> 89' AS is_masked,
        try_cast(trunc(try_cast(regexp_extract(age,
            '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INTEGER) AS age,
        CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS gender
    FROM eicu_patient
)
SELECT
    patientunitstayid AS stay_id_eicu, uniquepid, hospitalid, if(is_masked, 90, age) AS age, gender,
    avg(sbp) AS sbp_mean, min(sbp) AS sbp_min,
    max(sbp) AS sbp_max, count(sbp) AS sbp_count,
    avg(spo2) AS spo2_mean, min(spo2) AS spo2_min,
    max(spo2) AS spo2_max, count(spo2) AS spo2_count,
    avg(hr) AS hr_mean, min(hr) AS hr_min,
    max(hr) AS hr_max, count(hr) AS hr_count,
    avg(temperature) AS temperature_mean, min(temperature) AS temperature_min,
    max(temperature) AS temperature_max, count(temperature) AS temperature_count,
    avg(resp_rate) AS resp_rate_mean, min(resp_rate) AS resp_rate_min,
    max(resp_rate) AS resp_rate_max, count(resp_rate) AS resp_rate_count
FROM stays LEFT JOIN first_day USING (patientunitstayid)
GROUP BY ALL
