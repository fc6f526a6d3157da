-- From days: calendar.
holidays(month_day, holiday_name) AS (
    VALUES ('01-01', 'Año Nuevo'), ('01-06', 'Epifanía del Señor / Reyes'), ('05-01', 'Fiesta del Trabajo'),
        ('08-15', 'Asunción de la Virgen'), ('10-12', 'Fiesta Nacional de España'), ('11-01', 'Todos los Santos'),
        ('12-06', 'Día de la Constitución Española'), ('12-08', 'Inmaculada Concepción'), ('12-25', 'Navidad')
),
calendar AS (
    SELECT date, strftime(date, '%Y%m%d')::INTEGER AS date_key, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
        day(date)::INTEGER AS day_of_month, strftime(date, '%A') AS day_of_week, strftime(date, '%a') AS day_of_week_abbr,
        strftime(date, '%B') AS month_name, strftime(date, '%B ') || year(date) AS month_year,
        quarter(date)::INTEGER AS quarter, 'Q' || quarter(date) || ' ' || year(date) AS quarter_year,
        week(date)::INTEGER AS week_of_year, dayofyear(date)::INTEGER AS day_of_year,
        isodow(date) <= 5 AS is_weekday, isodow(date) > 5 AS is_weekend, holiday_name IS NOT NULL AS is_holiday, holiday_name
    FROM days LEFT JOIN holidays ON month_day = strftime(date, '%m-%d')
)
