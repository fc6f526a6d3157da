WITH ${cleaned_files},
${summary}
SELECT * EXCLUDE (scope) FROM summary
