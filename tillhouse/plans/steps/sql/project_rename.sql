WITH ${under_headers}
FROM under_headers
