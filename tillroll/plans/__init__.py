"""Whole jobs and reports.

Every function here takes ``(spark, tables_dir)`` - a folder holding the Parquet
tables ``tr_events`` (landed feed), ``menu_info`` (menu lines), ``opening_totals``
and ``total_store`` (serving-store snapshot) - plus optional parameters, and returns
a DataFrame.  Jobs that write also take or create an output folder.
"""
