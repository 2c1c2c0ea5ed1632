WITH months AS (
    SELECT month, month_name, count(*) AS trips, sum(total_amount) AS revenue FROM covered_trips GROUP BY ALL
)
SELECT this.*, this.revenue / nullif(previous.revenue, 0) AS revenue_vs_previous
FROM months this
LEFT JOIN months previous ON previous.month = this.month - 1
