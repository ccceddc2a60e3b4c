"""Writers: timesheet workbooks and JSON reports."""
