"""Persistence report: CRM enrollment and degree status on each check date, by student and by cohort."""
