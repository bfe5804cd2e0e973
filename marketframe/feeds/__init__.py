"""Parse raw feed responses and trades into typed rows.

Each response is one row with its request, HTTP status, fetch time and payload. Responses may be
duplicated, late or malformed; an unparseable response yields no rows and never fails a job.
"""
