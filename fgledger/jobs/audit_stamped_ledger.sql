-- Grain sums with the audit columns of a run at the jobs' fixed run time.
SELECT *, '1' AS validflag, 'rbac_user_superuser' AS valid_user, CAST(NULL AS TIMESTAMP) AS valid_date,
       'rbac_user_superuser' AS using_user, CAST(NULL AS TIMESTAMP) AS using_date,
       'root' AS tenant_id, 'rbac_user_superuser' AS create_user,
       TIMESTAMP '${run_ts}' AS create_date, 'rbac_user_superuser' AS update_user,
       CAST(NULL AS TIMESTAMP) AS update_date
FROM {{ledger_grain_sums}}
