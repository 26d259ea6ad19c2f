"""Readers for the intake tables, the workbook decoder and result writers."""
