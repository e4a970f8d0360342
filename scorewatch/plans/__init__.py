"""Query plans: the base and scored tables, reports, analyses, audits and their reference SQL."""
