-- Airport dimension with hashed key, hub flag and region.
SELECT md5(airport_code) AS airport_key, airport_code, airport_name, city, state, latitude, longitude,
       tz_offset, hub_weight, coalesce(hub_weight >= 7, false) AS is_major_hub,
       CASE WHEN state IN ('WA','OR','CA','NV','AZ','HI') THEN 'West'
            WHEN state IN ('CO','UT','TX','NM','MT','ID','WY') THEN 'Mountain/Southwest'
            WHEN state IN ('IL','MN','MI','OH','MO','WI','IN') THEN 'Midwest'
            WHEN state IN ('GA','FL','NC','TN','LA','SC') THEN 'Southeast'
            WHEN state IN ('NY','NJ','MA','PA','MD','DC','VA') THEN 'Northeast'
            ELSE 'Other' END AS region
FROM ({{stage_airports}})
