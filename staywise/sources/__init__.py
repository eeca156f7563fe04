"""Readers and writers: landed sheets, modelled CSV folders, run folders."""
