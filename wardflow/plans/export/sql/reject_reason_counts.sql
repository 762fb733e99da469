SELECT source_file, rejection_reason, count(*) AS n_rejected,
    count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM ${quarantine_rejects}
GROUP BY 1, 2
