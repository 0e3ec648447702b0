{dashboard_report}
