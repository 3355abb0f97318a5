"""Models trained on segments and itineraries to impute missing values and detect anomalies."""
