select * from ({load_audit}) a
