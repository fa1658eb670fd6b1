"""User preference analytics: feedback, profiles and recommendations."""
