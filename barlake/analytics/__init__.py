"""Research and data-quality jobs on trades and bars.

How a job handles skew from heavily traded instruments depends on its input. A daily history and a single day of minute
bars are bounded in size, so they use ordinary window functions. Trades and full intraday histories are unbounded, so
they are aggregated before the shuffle or scanned in time slices.
"""
