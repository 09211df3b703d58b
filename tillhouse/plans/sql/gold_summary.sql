WITH $from_bronze
SELECT * EXCLUDE (average_ticket) FROM ($headline_figures)
