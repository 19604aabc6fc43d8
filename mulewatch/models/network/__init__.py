"""The graph attention network (GATv2; Brody, Alon and Yahav, 2022): inference, pre-training and fine-tuning."""
