"""Jobs for charts, activity series and top listeners."""
