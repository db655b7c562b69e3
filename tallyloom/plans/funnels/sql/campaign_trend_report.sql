WITH days AS (
    SELECT campaign_id, report_date, coalesce(sum(visitors), 0)::BIGINT AS visitors,
           coalesce(sum(registrations), 0)::BIGINT AS registrations
    FROM funnel_days WHERE report_date IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT *, (row_number() OVER w - 1)::INT AS period_no, first(visitors) OVER w AS at_start,
           lag(visitors, 10) OVER w AS earlier, lead(report_date) OVER w IS NULL AS is_final
    FROM days WINDOW w AS (PARTITION BY campaign_id ORDER BY report_date)
)
SELECT campaign_id, period_no, report_date, visitors, registrations,
       visitors - coalesce(earlier, at_start) AS visitors_change, is_final,
       min(report_date) FILTER (visitors > 0 AND visitors >= 2 * at_start) OVER w AS double_date,
       min(report_date) FILTER (visitors > 0 AND 5 * registrations >= 3 * visitors) OVER w AS benchmark_date
FROM series WINDOW w AS (PARTITION BY campaign_id)
QUALIFY is_final OR period_no % 10 = 0
