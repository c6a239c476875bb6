-- Raw flight rows per source file plus a total row.
SELECT _source_file, count(*) AS row_count FROM flight_legs GROUP BY 1
UNION ALL SELECT NULL, count(*) FROM flight_legs
