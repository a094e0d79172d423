SELECT session_id,
       CASE WHEN auth_result = 'failure' THEN 1 ELSE 0 END AS auth_failure_flag,
       CASE WHEN resource_accessed IN ('finance_erp', 'payroll', 'hr_portal', 'secrets_vault', 'database_prod',
                                       'scada_gateway', 'plc_controller') THEN 1 ELSE 0 END AS resource_sensitive_flag
FROM clean
