"""Reusable DataFrame -> DataFrame steps of the reports.

* ``scope``         -- look-back, reportable ticket types, closed flag
* ``journal``       -- payload targets, role events, participants, agent interactions
* ``roles``         -- first-level and default roles, relevant events, ranking, padding, summaries
* ``business_time`` -- calendars, service-level profiles, local times, working windows and time
* ``asof``          -- backward and forward as-of joins over (key, hour) buckets
* ``sequence``      -- previous/next event and position of each row within its key
"""
