-- Required columns absent from each delivered file's header.
WITH h AS (
  SELECT file_path, CASE WHEN contains(file_path, 'inbox/short/') THEN 'short' ELSE 'ontime' END AS layout,
         list_transform(string_split(line, ','), lambda x: replace(x, '"', '')) AS header
  FROM ontime_files WHERE line_no = 1
),
req AS (
  SELECT 'ontime' AS layout, unnest(['FlightDate', 'Reporting_Airline', 'Flight_Number_Reporting_Airline', 'Origin', 'Dest',
                                     'CRSDepTime', 'Distance', 'Cancelled', 'Diverted']) AS missing_column
  UNION ALL
  SELECT 'short', unnest(['FL_DATE', 'OP_CARRIER', 'OP_CARRIER_FL_NUM', 'ORIGIN', 'DEST', 'CRS_DEP_TIME', 'CANCELLED', 'DIVERTED', 'DISTANCE'])
)
SELECT h.file_path, h.layout, req.missing_column FROM h JOIN req ON h.layout = req.layout
WHERE NOT list_contains(h.header, req.missing_column)
