-- Nations with their region.
SELECT n_nationkey AS nation_key, n_name AS nation, r_name AS region
FROM raw_nation JOIN raw_region ON r_regionkey = n_regionkey
