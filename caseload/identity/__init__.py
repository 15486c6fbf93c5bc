"""Client entity resolution across the three source systems, and referral analysis."""
