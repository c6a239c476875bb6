-- Feature rows with their split label (shared by the metric queries).
SELECT ff.*, s.split FROM ({{flight_features}}) ff JOIN ({{model_splits}}) s USING (flight_id)
