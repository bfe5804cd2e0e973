WITH days AS {{clean_fx_rates}}
SELECT fx_date, usd_ngn_rate,
    usd_ngn_rate - (
        SELECT last(earlier.usd_ngn_rate ORDER BY earlier.fx_date)
        FROM days earlier
        WHERE earlier.fx_date < coalesce(days.fx_date, 'infinity')
    ) AS rate_change
FROM days
