"""Reports on the game's systems, and audits that rebuild logged state from the events.

All operators in this package deduplicate events, so repeated deliveries are counted once.
"""
