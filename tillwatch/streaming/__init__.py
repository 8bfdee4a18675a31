"""Structured Streaming jobs. Each can be restarted without losing or duplicating output.

None uses a watermark: redeliveries and corrections arrive months late and must still be processed.
"""
