"""Data quality reports for sales data, orders and topics."""
