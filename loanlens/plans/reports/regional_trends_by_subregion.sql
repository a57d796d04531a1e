-- uses: regional_figures
SELECT * EXCLUDE (is_whole_region) FROM regional_figures WHERE subregion IS NOT NULL
