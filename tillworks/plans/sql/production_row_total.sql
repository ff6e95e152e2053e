SELECT max(group_total) AS prod_total FROM grain_counts WHERE table_group = 'prod'
