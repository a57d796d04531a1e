SELECT present(state) AS state, present(subregion) AS sub_region, present(region) AS region
FROM state_with_region
