SELECT report, report_no::BIGINT AS report_no, row_count, NULL::TEXT AS error
FROM (VALUES
    ('data_quality_report', 0, (SELECT count(*) FROM {{data_quality_report}})),
    ('monthly_revenue_running_total', 1, (SELECT count(*) FROM {{monthly_revenue_running_total}})),
    ('month_over_month_growth', 2, (SELECT count(*) FROM {{month_over_month_growth}})),
    ('top_products_by_country', 3, (SELECT count(*) FROM {{top_products_by_country}})),
    ('rfm_segments', 4, (SELECT count(*) FROM {{rfm_segments}})),
    ('cohort_retention', 5, (SELECT count(*) FROM {{cohort_retention}})),
    ('lapsed_customers', 6, (SELECT count(*) FROM {{lapsed_customers}})),
    ('orders_above_customer_average', 7, (SELECT count(*) FROM {{orders_above_customer_average}})),
    ('cancellation_rate_by_country', 8, (SELECT count(*) FROM {{cancellation_rate_by_country}}))
) AS log(report, report_no, row_count)
