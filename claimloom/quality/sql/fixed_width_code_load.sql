SELECT
    code AS diagnosis_code,
    file_lines,
    EXISTS (FROM diagnosis_list AS l WHERE l.diagnosis_code = code) AS in_sheet,
    (SELECT count(*) FROM diagnosis_rows AS d WHERE d.diagnosis_code = code) AS diagnosis_rows
FROM (SELECT trim(substring(raw_line, 1, 7)) AS code, count(*) AS file_lines FROM icd10_code_file GROUP BY 1)
WHERE code <> ''
