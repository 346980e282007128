"""Plans: jobs that touch storage or the catalog (publish, register, refresh, ad hoc SQL)."""
