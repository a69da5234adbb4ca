"""Structured Streaming jobs on the change feed.

Each has a ``start_...`` function that takes any event stream and returns the running query, and a
job function that processes the available feed files, stops and returns the result. If ``every`` is
set to a trigger interval, such as "10 minutes", it keeps running instead. Checkpoints are stored in
the output folder, so restarting with the same folder resumes the query.

No job uses a watermark: an edit can arrive years after the visit, and no event may be dropped.
"""
