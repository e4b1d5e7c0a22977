"""Jobs that keep tables current while order files arrive.

Corrections reach back months, so no row is ever too late and there are no watermarks. Every result is the same
whatever the batching and the order of arrival, and a stopped job resumes when it is started on the same location.
"""
