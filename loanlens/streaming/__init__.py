"""Streaming jobs that incrementally update stored tables.

Each job processes all data that has arrived since its last run in the same output folder, then
returns the stored table. Trigger it on each arrival or on a schedule. Results do not depend on
record order, batch boundaries or restarts. No job uses a watermark, because records can arrive
weeks late and must still be included.
"""
