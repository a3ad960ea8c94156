-- uses: first_listings
SELECT *, false AS inserted FROM dim_country
UNION ALL
SELECT *, true FROM first_listings ANTI JOIN dim_country USING (code)
