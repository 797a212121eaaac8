SELECT count(*) AS n_columns,
       count(*) FILTER (null_fraction > 0) AS n_incomplete,
       avg(null_fraction) AS mean_share,
       stddev_samp(null_fraction) AS std_share,
       min(null_fraction) AS min_share,
       quantile_cont(null_fraction, 0.25) AS p25,
       quantile_cont(null_fraction, 0.5) AS p50,
       quantile_cont(null_fraction, 0.75) AS p75,
       max(null_fraction) AS max_share
FROM ($null_fraction)
