-- The ticks whose price can go into ratios and logarithms.
traded AS (
    SELECT * FROM ticks WHERE time IS NOT NULL AND price > 0
)
