"""Continuous loading of booking workbooks as they land."""
