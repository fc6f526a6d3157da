WITH ${cleaned_records},
${summary}
SELECT * EXCLUDE (scope) FROM summary
