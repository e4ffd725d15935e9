"""Continuous (Structured Streaming) versions of selected reports."""

from cxlens.streaming.feeds import (contact_latency_feed, hourly_contact_counts_feed,
                                    late_leg_alerts_feed, rating_comments_feed,
                                    red_flag_claims_feed)

__all__ = ["contact_latency_feed", "hourly_contact_counts_feed", "late_leg_alerts_feed",
           "rating_comments_feed", "red_flag_claims_feed"]
