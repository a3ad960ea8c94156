-- uses: fitted_weights, filled_cells
SELECT DISTINCT feature, raw_weight, weight, low AS min_value, high AS max_value
FROM fitted_weights JOIN filled_cells USING (fit, feature)
WHERE fit = 'facts'
