"""Recruiting service data: vacancies, applicants, their change logs, and reports."""
