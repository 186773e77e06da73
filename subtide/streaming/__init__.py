"""Tables maintained incrementally with Structured Streaming.

Each ``maintain_...`` function starts a query that stores its checkpoint and tables under one
folder. When restarted on that folder, it resumes without losing or duplicating rows. Late data is
never dropped, so there are no watermarks: a late row updates the period it belongs to.
"""
