SELECT nullif(COLUMNS(*), '') FROM team_sla
