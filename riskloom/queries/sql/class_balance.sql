SELECT target, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM application_train
GROUP BY target
