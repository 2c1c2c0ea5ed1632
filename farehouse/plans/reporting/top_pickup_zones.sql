SELECT row_number() OVER (ORDER BY trips DESC, borough NULLS LAST, zone_name NULLS LAST)::INTEGER AS position, *
FROM bi_zone_revenue
QUALIFY position <= 10
