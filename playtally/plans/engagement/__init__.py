"""Audience, retention and funnel jobs and their reference SQL."""
