"""Write to, browse and analyse the patient store."""
