"""DuckDB reference query for the nested intake records."""

NEST_INTAKE_PARENTS = """
SELECT i.id, i.name, i.client_status, i.matter_id,
       (SELECT struct_pack(matter_number, open_date, status, contract_total)
        FROM matters m WHERE m.id = i.matter_id) AS matter,
       (SELECT struct_pack(staff_id, crm_user_id, f_name, l_name)
        FROM lookups WHERE kind = 'staff' AND work_email = i.strategy_specialist_email
        ORDER BY staff_id LIMIT 1) AS specialist
FROM intakes i
"""
