select cast(d as date) as date_day,
       cast(year(d) as integer) as year,
       cast(quarter(d) as integer) as quarter,
       cast(month(d) as integer) as month,
       cast(date_trunc('month', d) as date) as month_start_date,
       monthname(d) as month_name,
       cast(week(d) as integer) as week_of_year,
       cast(dayofyear(d) as integer) as day_of_year,
       cast(day(d) as integer) as day_of_month,
       cast(isodow(d) as integer) as day_of_week,
       dayname(d) as day_name,
       isodow(d) in (6, 7) as is_weekend
from range(date '2009-01-01', date '2013-01-01', interval 1 day) t(d)
