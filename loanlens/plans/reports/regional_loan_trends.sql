-- uses: regional_figures
SELECT * EXCLUDE (is_whole_region, subregion) FROM regional_figures WHERE is_whole_region
