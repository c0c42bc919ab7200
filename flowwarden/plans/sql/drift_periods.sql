-- The simulated periods.
SELECT 'Month ' || month AS period, [0, 0.15, 0.3, 0.45, 0.6, 0.8, 1][month + 1]::DOUBLE AS drift_level
FROM range(7) AS months(month)
