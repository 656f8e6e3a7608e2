SELECT row_key, family, qualifier, arg_max(value, version_ts) AS value, max(version_ts) AS version_ts,
       count(DISTINCT version_ts) AS versions
FROM statistic_cells GROUP BY row_key, family, qualifier
