SELECT * FROM reports WHERE report_kind = 'table'
