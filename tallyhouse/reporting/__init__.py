"""Reporting layer over the marts: KPIs, predefined breakdowns, ad-hoc reports and the dashboard."""
