from tillbridge.cli import main

main()
