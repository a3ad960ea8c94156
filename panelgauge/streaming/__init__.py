"""Streaming jobs that update tables as files arrive.

None of them uses a watermark, because observations can arrive arbitrarily late and must still be
processed. Results are independent of batch order, batch size and restarts.
"""
